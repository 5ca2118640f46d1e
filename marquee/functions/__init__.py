"""Column expressions: parsing of raw text, bands, cast-name multisets."""
