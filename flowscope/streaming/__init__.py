"""Score streaming flows and incrementally update the resulting tables and topics."""
