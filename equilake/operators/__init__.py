"""DataFrame -> DataFrame operators. None of them collects, prints or reads the clock."""
