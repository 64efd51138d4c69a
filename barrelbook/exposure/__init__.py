"""Volume and dollar exposure to steep discounts."""
