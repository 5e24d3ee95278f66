"""Raw data ingestion: capture folders, listing sheets, cell edits and bad-record quarantine."""
