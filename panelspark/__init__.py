"""panelspark: validated entity × day reporting panels and their reports on Spark."""
