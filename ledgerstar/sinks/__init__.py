"""Writers for landing, export and operational outputs."""
