"""DataFrame -> DataFrame operators.  None reads the clock or collects table data to the driver."""
