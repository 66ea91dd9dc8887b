"""Reports implemented as DataFrame transformations that accept either warehouse tables or ``Dataset`` views."""
