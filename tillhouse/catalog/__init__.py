"""The product catalog: keys, nutrition, shelf labels, translations and supplier payloads."""
