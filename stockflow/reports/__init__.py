"""Management reports over the inbound summary."""
