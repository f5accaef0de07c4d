"""Landing layer: validation and byte-for-byte archiving of raw responses."""
