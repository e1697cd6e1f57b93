"""The one-page overview of transfer values and advertising."""
