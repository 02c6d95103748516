"""Complete jobs over a folder of tables or a catalog database, each with its expected-result ``.sql`` beside it."""
