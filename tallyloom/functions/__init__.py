"""Column expressions: tokens, item splitting, access-log parsing."""
