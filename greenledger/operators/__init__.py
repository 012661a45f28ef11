"""Generic DataFrame operators that are independent of any specific register."""
