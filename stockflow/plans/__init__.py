"""The inbound dataflow: from warehouse documents to the signed ledger and its summary."""
