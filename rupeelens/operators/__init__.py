"""DataFrame -> DataFrame operators of the retail analytics library."""
