"""Event sources: Parquet tables, the JSON landing folder and archive replays."""
