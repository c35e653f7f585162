"""Table readers that apply declared schemas, and writers that never expose partial output."""
