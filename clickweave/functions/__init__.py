"""Column expressions for event parameters, channel grouping, arrays and UTC time."""
