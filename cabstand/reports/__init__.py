"""The trip view, dashboard metrics and ad-hoc queries on the star schema."""
