"""Supply chain processing: delivery notes, goods receipts, cost lists, restocking and stock transfers."""
