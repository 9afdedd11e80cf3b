"""Read-only SQL over the published tables, for analysts and their assistants."""
