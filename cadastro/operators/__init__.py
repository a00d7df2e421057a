"""DataFrame operators (``DataFrame -> DataFrame``), independent of any table."""
