"""Table storage: the warehouse and the scratch space in the shared checkpoint directory."""
