"""DataFrame -> DataFrame operators of the register."""
