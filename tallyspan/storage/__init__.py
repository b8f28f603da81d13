"""Storage and safe publishing of job output."""
