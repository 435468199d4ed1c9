"""General DataFrame operators. They take column names as arguments, so
they work on any table; the ride models are compositions of them."""
