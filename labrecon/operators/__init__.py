"""Generic DataFrame operators the billing plans are composed of."""
