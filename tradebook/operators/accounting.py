"""Accounting rules, expressed as SQL that applies one ``trade`` to a position state, ``book``.

``book`` has ``shares``, ``basis`` and ``realised``. ``trade`` has ``is_buy``, the signed ``change`` in shares
and ``px_exec``. An entry with a non-null ``brought`` is an opening position rather than a trade, with
its cost basis in ``px_exec`` and its realised P&L in ``brought``.
"""

from dataclasses import dataclass

_NEW_SHARES_SQL = "(book.shares + trade.change)"
_AVERAGE_COST_SQL = (
    f"(book.basis * book.shares + trade.px_exec * trade.change) / {_NEW_SHARES_SQL}"
)
_OLD_WEIGHT_SQL = f"book.shares / {_NEW_SHARES_SQL}"
_GAIN_PER_SHARE_SQL = "(trade.px_exec - book.basis)"


@dataclass(frozen=True)
class AccountingCase:
    """One CASE branch: the new cost ``basis`` and realised ``gain`` for a trade that matches ``when``.

    ``carry`` is the coefficient of the old basis in the new basis, or null if the basis is reset.
    """

    when: str
    basis: str = "book.basis"
    gain: str = "0D"
    carry: str = "1D"


@dataclass(frozen=True)
class Accounting:
    """An accounting rule defined by ordered cases. The first matching case applies."""

    cases: tuple[AccountingCase, ...]

    @staticmethod
    def named(name: str) -> "Accounting":
        """Look up a rule in ``ACCOUNTING_RULES`` by name."""
        if name not in ACCOUNTING_RULES:
            raise ValueError(
                f"accounting must be one of {sorted(ACCOUNTING_RULES)}, not {name!r}"
            )
        return ACCOUNTING_RULES[name]

    def sql(self, field_name: str) -> str:
        """Build a CASE expression for the ``basis``, ``gain`` or ``carry`` of the first matching case."""
        opening_case = AccountingCase(
            "trade.brought IS NOT NULL",
            basis="trade.px_exec",
            gain="trade.brought",
            carry="NULL",
        )
        branches = (
            f"WHEN {case.when} THEN {getattr(case, field_name)}"
            for case in (opening_case, *self.cases)
        )
        return f"CASE {' '.join(branches)} END"

    @property
    def booked(self) -> str:
        """SQL expression for the position state after applying the trade."""
        return position_state_sql(
            _NEW_SHARES_SQL, self.sql("basis"), f"book.realised + {self.sql('gain')}"
        )


def position_state_sql(
    shares: str = "0L", basis: str = "0D", realised: str = "0D"
) -> str:
    """Build the SQL struct for a position state. All fields default to zero."""
    return f"named_struct('shares', {shares}, 'basis', {basis}, 'realised', {realised})"


ACCOUNTING_RULES = {
    # Buys update the average cost basis and sells realise P&L against it, even for short positions.
    "long_biased": Accounting(
        (
            AccountingCase(f"trade.is_buy AND {_NEW_SHARES_SQL} = 0"),
            AccountingCase(
                "trade.is_buy", basis=_AVERAGE_COST_SQL, carry=_OLD_WEIGHT_SQL
            ),
            AccountingCase(
                f"{_NEW_SHARES_SQL} = 0",
                basis="0D",
                gain=f"{_GAIN_PER_SHARE_SQL} * -trade.change",
                carry="NULL",
            ),
            AccountingCase("true", gain=f"{_GAIN_PER_SHARE_SQL} * -trade.change"),
        )
    ),
    # Conventional average cost: increasing a position updates the basis, and reducing it realises P&L.
    "signed": Accounting(
        (
            AccountingCase("trade.change = 0"),
            AccountingCase(
                "sign(book.shares) != -sign(trade.change)",
                basis=_AVERAGE_COST_SQL,
                carry=_OLD_WEIGHT_SQL,
            ),
            AccountingCase(
                f"sign(book.shares) = sign{_NEW_SHARES_SQL}",
                gain=f"{_GAIN_PER_SHARE_SQL} * -trade.change",
            ),
            AccountingCase(
                "true",
                basis=f"if({_NEW_SHARES_SQL} = 0, 0D, trade.px_exec)",
                gain=f"{_GAIN_PER_SHARE_SQL} * book.shares",
                carry="NULL",
            ),
        )
    ),
}
