"""Jobs over the customer/order vault: staging, storage, loads and named queries."""
