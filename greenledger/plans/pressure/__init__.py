"""Environmental pressure from emission sources on protected sites and trees."""
