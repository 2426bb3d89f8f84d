"""Inputs and outputs: declared schemas, table readers, the ledger and export extracts,
holiday calendars, funding-sheet parsing, and the report and table sinks."""
