"""Names and limits that the reconciliation depends on, in one place."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Role-naming convention, settings-property keys and sizing limits.

    A service named ``a-b`` owns the user role ``a_b`` + ``user_role_suffix`` and the
    assumable role ``a_b`` + ``assumable_role_suffix``. The user role carries the API's
    privileges and is granted to each entitled user; each entitled user is granted to
    the assumable role, which the gateway login may switch to.
    """

    # Suffixes appended to a service's role base to name its two roles.
    user_role_suffix: str = "_api_users"
    assumable_role_suffix: str = "_api_assumable_role"
    # The settings property: property_type / property_name of the module's document.
    settings_type: str = "Defaults"
    settings_name: str = "role_sync"
    # Fallbacks when the settings document does not name them.
    default_authenticator: str = "pgr_atr"
    default_all_users_role: str = "all_api_users"
    # Keys the settings document must carry.
    required_keys: tuple[str, ...] = ("method",)
    # Longest role name, in UTF-8 bytes, that the database keeps without truncation.
    max_name_bytes: int = 63
    # Relations derived from the service dimension (role names, role oids) are
    # broadcast while the service table has at most this many rows.
    broadcast_service_rows: int = 200_000


DEFAULT_SETTINGS = Settings()
