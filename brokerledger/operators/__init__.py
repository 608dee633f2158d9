"""Table-in, table-out operators of the commission platform."""
