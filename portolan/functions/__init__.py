"""Column expressions shared by the jobs. Arguments are column names or SQL expressions."""
