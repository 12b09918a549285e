"""The bronze, silver and gold jobs, and the daily refresh that orchestrates them."""
