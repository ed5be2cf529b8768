"""First-in, first-out ageing, costing and provisioning."""
