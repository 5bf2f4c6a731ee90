"""Input tables, stored results and relational databases."""
