"""Generic DataFrame operators that are independent of the event schema and robust to data skew."""
