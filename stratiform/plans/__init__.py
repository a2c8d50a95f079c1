"""Layer transforms, the layered table store, loads and the jobs built on them."""
