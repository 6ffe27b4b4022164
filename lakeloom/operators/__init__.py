"""DataFrame-to-DataFrame operators. They take column names and values as
arguments, read nothing themselves, and leave planning to Catalyst."""
