"""Jobs that modify stored data. Each can be safely interrupted at any point and rerun."""
