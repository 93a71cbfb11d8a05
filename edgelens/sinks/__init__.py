"""Writers for reports, documents, topic records, quarantine and archive."""
