"""Identity resolution for people registered under more than one patient id."""
