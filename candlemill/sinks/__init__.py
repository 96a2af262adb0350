"""Writers for plain files, timestamped reports and atomically updated tables."""
