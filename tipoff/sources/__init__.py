"""Reading landed inputs and storing, reading and serving results."""
