"""Column expressions shared by the operators: rules, UTC dates, text handling and parsing."""
