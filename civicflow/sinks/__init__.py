"""Writers: publication tables, partitioned senders, CSV and GeoJSON files, map tiles, external tables."""
