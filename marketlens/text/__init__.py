"""Review text processing: tokenization, stemming, phrase extraction and TF-IDF features."""
