"""Online orders: shopping lists, picking, substitutes, delivery promises and delivery areas."""
