"""Column-expression helpers: JSON fields, strict time parsing and text splitting."""
