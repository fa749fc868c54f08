"""Apply late reports, amendments and withdrawals to stored tables and track the resulting changes."""
