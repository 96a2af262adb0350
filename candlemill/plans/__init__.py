"""The batch job: configuration, ledger, execution and reprocessing of late-arriving files."""
