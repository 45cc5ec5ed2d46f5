"""Bronze layer: raw source data stored as text with lineage metadata, without casting or cleaning."""
