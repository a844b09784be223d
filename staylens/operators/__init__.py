"""DataFrame -> DataFrame operators of the readmission batch."""
