"""Till and lane data: scan counters, barcodes, IP addresses, event payloads and printed receipts."""
