"""Data quality: the rules that silver must pass before gold is published, and assertions on gold itself."""
