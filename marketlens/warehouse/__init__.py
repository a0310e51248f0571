"""Load raw exports into typed, validated and remodelled warehouse tables."""
