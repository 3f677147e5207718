"""Writers: year-partitioned fact tables, CSV exports, validated replacement."""
