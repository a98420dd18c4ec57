"""Column expressions: envelope fields, payload decoding, device clocks and scoring."""
