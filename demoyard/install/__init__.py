"""Install demos, customizing their content and resources for each install request."""
