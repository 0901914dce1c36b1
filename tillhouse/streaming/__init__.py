"""Tables updated incrementally from streams with late, out-of-order and duplicate rows."""
