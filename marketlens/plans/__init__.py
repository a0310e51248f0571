"""Commerce reports: revenue, traffic, categories, customers, delivery, payments and maps."""
