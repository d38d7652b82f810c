"""DataFrame -> DataFrame operators of the activity load."""
