"""Feed readers, validation, quarantine and warehouse storage."""
