"""Data quality: validate incoming tables against their constraints and cast them to the declared schema."""
