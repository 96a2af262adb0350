"""Models trained on valid bars, either across all instruments with MLlib or per instrument."""
