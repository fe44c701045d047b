"""Column expressions: Column in, Column out, no shuffle and no Python at run time."""
