"""Column-level functions: text repair, date parsing, keys, nested data, change rows."""
