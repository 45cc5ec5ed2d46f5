"""Silver layer: typed, validated tables. Every raw row is either accepted or quarantined."""
